           unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature,
           unnest([if(isnan(m), NULL, m)
                   FOR m IN [sepal_length, sepal_width, petal_length, petal_width]]) AS x
