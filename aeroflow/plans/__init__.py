"""Jobs and analysis queries composed from the operators.

Each public query function takes ``(spark, data_dir)``, reads the input tables
it needs from that folder and returns a DataFrame; the ``DataFrame -> DataFrame``
building blocks next to them take already-loaded inputs.
"""
