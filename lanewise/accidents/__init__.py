"""Loading, enriching and reporting on road accidents."""
