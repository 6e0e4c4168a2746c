"""Multi-step jobs: experiments, batch scoring and model registration."""
