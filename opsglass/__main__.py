from opsglass.cli import main

main()
