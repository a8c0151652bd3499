from tickframe.cli import main

main()
