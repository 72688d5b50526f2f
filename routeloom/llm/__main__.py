from routeloom.llm.cli import main

main()
