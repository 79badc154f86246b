"""Query plans: the named reports, facts, dimensions and pipelines.

Each public function takes a SparkSession and the folder holding the source
tables, and returns a DataFrame. Functions that must store data write under
a fresh folder of the shared work area (see ``storage``).
"""
