"""Read, audit and compact landed files and the staging layer's change feed."""
