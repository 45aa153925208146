from rentloom.cli import main

main()
