"""DataFrame-to-DataFrame operators, grouped by domain: ``ratings``, ``text`` and ``clustering``."""
