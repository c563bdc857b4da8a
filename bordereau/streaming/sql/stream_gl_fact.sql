-- uses: build_gl_fact
SELECT * FROM build_gl_fact
