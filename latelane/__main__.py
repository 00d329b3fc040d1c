from latelane.cli import main

main()
