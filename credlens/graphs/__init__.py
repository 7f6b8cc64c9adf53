"""Graph analysis of relationships between devices and between the services they expose."""
