from routeloom.cli import main

main()
