from tests.support.fixtures import folders, spark, warehouse, without_broadcasts

__all__ = ["folders", "spark", "warehouse", "without_broadcasts"]
