"""DataFrame operators: observation roll-ups, spatial joins, nearest-node sampling,
forecast cubes, regular grids, splines and table profiles."""
