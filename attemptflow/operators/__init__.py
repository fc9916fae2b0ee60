"""DataFrame-in, DataFrame-out reports, data-quality views and reconciliations.

* ``reports`` - the stored reports: per-learner attempts, per-type ratios,
  weekly summaries and their additive per-week partials.
* ``activity`` - activity analytics: weekly actives, rankings, cohorts,
  streaks, concentration.
* ``approx`` - sketch-based summaries for very large raw tables.
* ``quality`` - late and repeated rows, spelling variants of types and ids.
* ``api_quality`` - which fetch a load uses and what its records hold.
* ``reconcile`` - stored tables against each other and against the API.
"""
