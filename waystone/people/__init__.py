"""Person data from documents and census pages: typed mentions, demography and family links."""
