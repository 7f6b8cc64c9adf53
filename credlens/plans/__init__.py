"""Multi-step jobs that read and modify a warehouse. Each is safe to rerun after an interruption."""
