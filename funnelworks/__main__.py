from funnelworks.cli import main

main()
