"""Data sources and sinks: deliveries, table folders, the warehouse and exports."""
