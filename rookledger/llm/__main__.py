"""Run a corpus job from the command line."""

from rookledger import cli
from rookledger.catalog import get_module_jobs
from rookledger.llm import jobs

cli.main(commands=get_module_jobs(jobs))
