from bargain_radar.cli import main

main()
