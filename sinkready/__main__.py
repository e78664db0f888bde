from sinkready.cli import main

main()
