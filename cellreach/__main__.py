from cellreach.cli import main

main()
