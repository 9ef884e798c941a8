"""Analytics on the user comment graph: influence, reach, connected components and communities."""
