"""Report plans: DataFrame -> DataFrame steps and runners over a folder of tables."""
