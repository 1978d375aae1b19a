from fleetlens.cli import main
from fleetlens.llm import jobs

main(modules=[jobs])
