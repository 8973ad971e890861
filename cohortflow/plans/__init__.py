"""Composed plans: the forecast pipeline and the runnable jobs over a table folder."""
