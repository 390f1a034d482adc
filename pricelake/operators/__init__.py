"""DataFrame -> DataFrame building blocks: staging, resolution, marts, checks, analytics."""
