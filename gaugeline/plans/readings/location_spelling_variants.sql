SELECT location, standard_location, readings FROM standard_spellings
