from recolake.cli import main

main()
