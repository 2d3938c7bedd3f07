from claimcast.cli import main

main()
