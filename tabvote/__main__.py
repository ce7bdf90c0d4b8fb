from tabvote.cli import main

main()
