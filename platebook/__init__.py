"""A PySpark warehouse for licence-plate sightings: which plate was seen, where and when."""
