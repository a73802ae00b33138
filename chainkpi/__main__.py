from chainkpi.cli import main

main()
