"""wxverify: forecast verification against station observations, as Spark jobs.

The package rolls raw station reports up to daily metric observations, builds
day-of-year climatologies, locates stations in province polygons, samples
gridded forecasts at the nearest node, summarises model-versus-observation
skill over lead windows, grids the results with damped biharmonic splines and
clips them to a country.  It also loads observation replicas incrementally
(batch and Structured Streaming) and profiles tables.

Every operator takes and returns DataFrames or Columns so that Catalyst plans
the whole job; Python workers run only where a dense linear solve or a binary
file decoder is needed.
"""

__version__ = "0.1.0"
