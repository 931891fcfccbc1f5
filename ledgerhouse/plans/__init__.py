"""Multi-step pipelines that move the warehouse from one consistent state to the next."""
