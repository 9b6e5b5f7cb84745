from tabledoc.cli import get_module_jobs, main
from tabledoc.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
