from opsglass.llm.cli import main

main()
