"""Reports of cooking time by difficulty for a single ingredient, all ingredients and food groups."""
