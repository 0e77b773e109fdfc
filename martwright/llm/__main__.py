from martwright.llm.cli import main

main()
