from squadlake.cli import main

main()
