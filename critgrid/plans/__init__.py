"""The jobs: scoring stages and runs, freshness checks, landing-folder, history, data-quality and run-day reports, register history, estimates and asset identity."""
