from pumpcast.cli import main

main()
