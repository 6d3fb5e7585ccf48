from linegauge.cli import main

main()
