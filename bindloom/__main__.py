from bindloom.cli import main

main()
