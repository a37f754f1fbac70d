"""DataFrame transformations over observations and room documents."""
