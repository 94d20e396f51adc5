"""Well-data integration on PySpark.

Turns raw oil and gas records (completions, production readings, GIS
locations, economics forecasts, directional-survey responses and
configuration submissions) into analysis-ready tables with plain DataFrame
transformations.  Sub-packages:

* ``functions`` - Column expressions (keys, numeric text, JSON, time zones).
* ``sources``   - readers of the raw inputs and writers of the target tables.
* ``operators`` - DataFrame -> DataFrame transformations, one per business rule.
* ``plans``     - the jobs: read inputs, apply operators, write targets.
* ``streaming`` - continuously running versions of three jobs.
"""

DEFAULT_AREAS = ("Kenai - KEN", "Cook Inlet Offshore - CIO")
DEFAULT_AS_OF = "2024-12-31"
