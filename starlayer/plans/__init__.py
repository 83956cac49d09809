"""The retail pipeline: silver and gold builds, audits, reports and jobs."""
