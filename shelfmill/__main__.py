from shelfmill.cli import main

main()
