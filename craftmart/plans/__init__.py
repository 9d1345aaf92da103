"""The marketplace jobs: loading the star, reporting on it and refreshing the mart."""
