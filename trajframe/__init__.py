"""trajframe: molecular-dynamics trajectory analysis on Spark DataFrames.

The library turns topology text and delivered trajectory frames into one
labelled row per atom per frame, selects atoms by residue and atom name, and
answers geometry requests (distances, angles, dihedrals, average structures,
coordinate-file export) as distributed Spark jobs.

Modules:

* ``sources``   - reading topology text, trajectory frames (Parquet tables or
  NetCDF files) and writing outputs
* ``functions`` - Column-expression helpers (vector maths, masks, natural sort)
* ``operators`` - the DataFrame operators (topology, ingest, geometry, contacts)
* ``plans``     - request validation and end-to-end jobs over a table folder
* ``streaming`` - Structured Streaming jobs over the frame stream
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run on executors (pandas UDFs, mapInArrow and
# applyInPandas steps) travel with the task by value, so executors need not
# have the package installed or on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
