"""Jobs: each takes a SparkSession and the folder holding the raw shop tables,
loads what it needs, runs the operators and returns the result DataFrame.
Jobs that store tables write them under the session's output folder
(``shopwise.session.output_root``), each run in a fresh folder."""
