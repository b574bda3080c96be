from buyerpulse.cli import get_module_jobs, main
from buyerpulse.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
