"""kvartal: Spark jobs that keep a real-estate classifieds table clean and current.

Landed marketplace pages, liveness probes, geocoder answers and metro-station exports are
turned into the next snapshot of a de-duplicated ``listings`` table, with analytics over it.
"""
