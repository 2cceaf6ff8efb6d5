"""Multi-step jobs: the build of all models and the end-to-end nightly refresh."""
