from tallyflow.llm.cli import main

main()
