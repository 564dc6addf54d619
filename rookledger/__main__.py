from rookledger.cli import main

main()
