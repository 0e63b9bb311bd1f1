"""Hadoop SequenceFile I/O. Spark has no DataFrame source for this format, so reads and writes use RDDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, make_valid_utf8, substring

from shelfmill.functions.fields import require
from shelfmill.sources.filesystem import FileSystem

_TEXT = "org.apache.hadoop.io.Text"
_INPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileAsTextInputFormat"
_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"

# Spark encoder name and Hadoop Writable class for each column type.
_WRITABLES = {
    "string": ("STRING", _TEXT),
    "int": ("INT", "org.apache.hadoop.io.IntWritable"),
    "bigint": ("LONG", "org.apache.hadoop.io.LongWritable"),
}


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(key, value)`` pairs from a file, folder or glob as strings, regardless of their stored types.

    The pairs are encoded as Java beans, which keeps the scan in the JVM. ``SparkContext.sequenceFile`` would
    send every record to a Python worker and back.
    """
    load_class = getattr(spark._jvm, "java.lang.Class").forName
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    text_cls = load_class(_TEXT)
    min_partitions = spark.sparkContext.defaultParallelism
    pairs = spark._jsc.hadoopFile(
        path, load_class(_INPUT_FORMAT), text_cls, text_cls, min_partitions
    ).rdd()
    beans = spark._jsparkSession.createDataset(
        pairs, encoders.tuple(encoders.bean(text_cls), encoders.bean(text_cls))
    )
    return DataFrame(beans.toDF(), spark).select(
        _decode_text_bean("_1").alias("key"), _decode_text_bean("_2").alias("value")
    )


def _decode_text_bean(bean_col: str) -> Column:
    # Hadoop reuses the buffer, so only its first ``length`` bytes belong to the current record.
    return make_valid_utf8(
        substring(f"{bean_col}.bytes", 1, col(f"{bean_col}.length")).cast("string")
    )


def write_count_pairs(rows: DataFrame, path: str, key: str, count: str) -> None:
    """Write text keys with 32-bit integer values to a new folder. Fail the job if a count overflows."""
    is_valid = col(count).between(-(2**31), 2**31 - 1) & col(key).isNotNull()
    pairs = rows.filter(
        require(
            is_valid, "not a text key with a 32-bit count", concat_ws(" ", key, count)
        )
    )
    write_sequence_files(pairs.select(key, col(count).cast("int")), path)


def write_sequence_files(pairs: DataFrame, path: str) -> None:
    """Write two non-null string or integer columns as SequenceFiles in a new folder. The rows stay in the JVM."""
    jvm = pairs.sparkSession._jvm
    load_class = getattr(jvm, "java.lang.Class").forName
    encoders = getattr(jvm, "org.apache.spark.sql.Encoders")
    encoder_names, writables = zip(*(_WRITABLES[dtype] for _, dtype in pairs.dtypes))
    dataset = getattr(pairs._jdf, "as")(
        encoders.tuple(*(getattr(encoders, name)() for name in encoder_names))
    )
    converter = getattr(jvm, "org.apache.spark.api.python.JavaToWritableConverter")()
    convert_rdd = getattr(
        jvm, "org.apache.spark.api.python.PythonHadoopUtil"
    ).convertRDD
    with FileSystem(pairs.sparkSession, path).publish(path) as staging_path:
        records = convert_rdd(dataset.rdd(), converter, converter).toJavaRDD()
        pair_rdd = getattr(jvm, "org.apache.spark.api.java.JavaPairRDD").fromJavaRDD(
            records
        )
        pair_rdd.saveAsNewAPIHadoopFile(
            staging_path, *map(load_class, (*writables, _OUTPUT_FORMAT))
        )
