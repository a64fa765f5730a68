"""DataFrame operators: selection, layouts, monitors, positions, statistics, graphs."""
