"""Starts a job from spark-submit: ``spark-submit run_job.py daily_ctr /data/app --output /out``."""

from feedscope.cli import main

if __name__ == "__main__":
    main()
