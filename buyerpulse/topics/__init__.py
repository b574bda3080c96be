"""Topic modelling of buyer feedback: one model per category, all fitted in the same Spark jobs."""
