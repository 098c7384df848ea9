"""Query plans composed from the operators: corpus store and reports."""
