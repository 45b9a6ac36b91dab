from emberkit.cli import main

main()
