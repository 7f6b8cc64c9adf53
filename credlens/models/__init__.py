"""Statistical models of the devices, trained on Spark."""
