from ochava.cli import main

main()
