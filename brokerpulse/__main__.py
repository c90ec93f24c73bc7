from brokerpulse.cli import main

main()
