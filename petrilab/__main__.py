from petrilab.cli import main

main()
